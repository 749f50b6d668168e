"""SentencePiece encoding by a max-plus parallel scan, and decoding.

A document is cut into chunks of equal length, wherever that falls, and the chunks are dealt out
over the cluster. Each yields its transfer matrix. A document's matrices are combined to learn which
piece lies on each cut, and then every chunk traces its own part of the best path. A document of a
single chunk has nothing to combine and is traced where it is read, without a shuffle.

The sentencepiece package only reads the model and normalises text; the search is `lattice`'s.
"""

from collections.abc import Iterator
from functools import partial
from io import BytesIO
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    expr,
    flatten,
    length,
    posexplode,
    sort_array,
    struct,
    substring,
)
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from trastienda.llm import lattice
from trastienda.llm.arrays import make_list_array, offsets
from trastienda.llm.frames import (
    DOCUMENT_KEY,
    make_batched_udf,
    document_key_columns,
    text_or_empty,
    with_struct_fields,
    join_on_document_key,
)
from trastienda.llm.vocabulary import Vocabulary
from trastienda.operators.joins import repartition_for_fanout

# Code points per chunk. No result depends on it.
CHUNK_SIZE = 1 << 15

# Field numbers and values in a model file: its trainer settings, their model type, and two types.
_TRAINER_SPEC = 2
_MODEL_TYPE = 3
_UNIGRAM = 1
_BPE = 2


class Tokenizer:
    """A unigram or BPE model file, ready for tasks. Its size is that of the vocabulary."""

    def __init__(self, model_file: str):
        model = Path(model_file).read_bytes()
        self.library = library = SentencePieceProcessor(model_proto=model)
        kind = _parse_protobuf_fields(
            _parse_protobuf_fields(model).get(_TRAINER_SPEC, b"")
        ).get(_MODEL_TYPE, _UNIGRAM)
        special = (
            library.is_control,
            library.is_unknown,
            library.is_byte,
            library.is_unused,
        )
        pieces = {
            number: (library.id_to_piece(number), library.get_score(number))
            for number in range(len(library))
            if not any(test(number) for test in special)
        }
        mark = lattice.WORD_MARKER
        if kind not in (_UNIGRAM, _BPE) or any(
            mark in p.lstrip(mark) for p, _ in pieces.values()
        ):
            raise ValueError(
                "Need a unigram or BPE model whose pieces do not span words"
            )
        self.vocabulary = Vocabulary(pieces, bpe=kind == _BPE)
        self._finder = lattice.ViterbiDecoder(self.vocabulary)
        self._byte_ids = [library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self._surfaces = [self._surface(number) for number in range(len(library))]
        self._added_prefix = b" " if library.normalize("a").startswith(mark) else b""

    def normalize(self, texts: pa.Array) -> list[str]:
        return [
            self.library.normalize(text) if text else "" for text in texts.to_pylist()
        ]

    def trace(self, normalized: pa.StringArray) -> pa.ListArray:
        """The ids of strings that start and end between pieces."""
        paths = self._finder.best_paths(normalized)
        unknown = np.flatnonzero(paths.values.to_numpy() == self.vocabulary.unknown)
        rows = np.unique(
            np.searchsorted(paths.offsets.to_numpy(), unknown, "right") - 1
        )
        spelled = [
            self._spell(normalized[row].as_py(), paths[row].values) for row in rows
        ]
        chosen = np.arange(len(paths))
        chosen[rows] = len(paths) + np.arange(len(rows))
        return pa.concat_arrays([paths, pa.array(spelled, paths.type)]).take(chosen)

    def texts(self, paths: pa.ListArray) -> list[str]:
        """What lists of ids spell. Bytes that are not UTF-8 become replacement characters."""
        ids = paths.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, len(self._surfaces)
        )
        surfaces = pa.array([*self._surfaces, b""]).take(ids)
        joined = pc.binary_join(
            make_list_array(offsets(paths.value_lengths().to_numpy()), surfaces), b""
        )
        spelled = (data.removeprefix(self._added_prefix) for data in joined.to_pylist())
        return [data.decode(errors="replace") for data in spelled]

    def _surface(self, number: int) -> bytes:
        piece = self.library.id_to_piece(number)
        if self.library.is_byte(number):
            return bytes.fromhex(piece[3:5])
        if self.library.is_control(number) or self.library.is_unknown(number):
            return self.library.decode([number]).encode()
        return piece.replace(lattice.WORD_MARKER, " ").encode()

    def _spell(self, text: str, path: pa.Array) -> np.ndarray:
        """Put the ids of its bytes for each character without a piece, or else the unknown id."""
        ids = path.to_numpy()
        unknown = np.flatnonzero(ids == self.vocabulary.unknown)
        places = np.cumsum(self.vocabulary.lengths[ids])[unknown] - 1
        parts = np.split(ids, unknown)
        for part, place in enumerate(places, 1):
            spelling = [self._byte_ids[byte] for byte in text[place].encode()]
            if self.library.is_unknown(spelling[0]):
                del spelling[1:]
            parts[part] = np.concatenate([spelling, parts[part][1:]])
        return np.concatenate(parts, dtype=np.int32)


def encode(
    docs: DataFrame, tokenizer: Tokenizer, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Add `token_ids`, the model's encoding of the whole `text`, without start or end marks.

    Null and empty texts have no ids. Ids of documents may be null or repeated, and every row gets
    its result. A model without byte pieces gives one unknown id per character that it lacks.
    """
    short, giants = _split_short_and_encode_long(docs, tokenizer, chunk_size)
    whole = make_batched_udf(partial(_encode, tokenizer), "token_ids array<int>")
    return with_struct_fields(short, whole(text_or_empty())).union(giants)


def encode_and_verify(
    docs: DataFrame, tokenizer: Tokenizer, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """`encode`, and add `round_trip`: whether the ids `decode` to the text, null being empty.

    A short document is decoded by the worker that encoded it, so a task needs one worker, not two.
    """
    short, giants = _split_short_and_encode_long(docs, tokenizer, chunk_size)
    whole = make_batched_udf(
        partial(_encode_and_verify, tokenizer),
        "token_ids array<int>, round_trip boolean",
    )
    same = _decode_column(tokenizer, "text")["text"] == text_or_empty()
    verified = with_struct_fields(giants, struct("token_ids", same.alias("round_trip")))
    return with_struct_fields(short, whole(text_or_empty())).union(verified)


def decode(rows: DataFrame, tokenizer: Tokenizer, name: str = "text") -> DataFrame:
    """Add the text that `token_ids` spell, as column `name`.

    It is the text as the model normalised it, with a space for every word mark. Null ids, and ids
    that the model does not have, are skipped; a null list gives the empty text.
    """
    return with_struct_fields(rows, _decode_column(tokenizer, name))


def _decode_column(tokenizer: Tokenizer, name: str) -> Column:
    spell = make_batched_udf(partial(_decode, tokenizer), f"`{name}` string", 1 << 19)
    return spell(coalesce("token_ids", array()).cast("array<int>"))


def _split_short_and_encode_long(
    docs: DataFrame, tokenizer: Tokenizer, chunk_size: int
) -> tuple[DataFrame, DataFrame]:
    """The documents of a single chunk as they are, and the others with their `token_ids`."""
    fits = length(text_or_empty()) <= chunk_size
    giants = docs.filter(~fits)
    return docs.filter(fits), join_on_document_key(
        giants, _scan(giants, tokenizer, chunk_size)
    )


def _scan(giants: DataFrame, tokenizer: Tokenizer, chunk_size: int) -> DataFrame:
    """The `token_ids` of each distinct document, computed chunk by chunk."""
    cut = make_batched_udf(
        partial(_split_into_chunks, tokenizer, chunk_size),
        "chunks array<struct<text: string, start: int, end: int>>",
    )
    chunks = (
        giants.select(
            struct(*document_key_columns()).alias("document"),
            posexplode(cut(text_or_empty())["chunks"]).alias("number", "chunk"),
        )
        .select("document", "number", "chunk.*")
        .distinct()
    )
    chunks = repartition_for_fanout(chunks, "document", "number")
    key = list(chunks.schema)[:2]
    matrices = chunks.mapInArrow(
        partial(_compute_chunk_matrices, tokenizer),
        StructType(
            [*key, *StructType.fromDDL("backs array<int>, matrix array<double>")]
        ),
    )
    cuts = matrices.groupBy("document").applyInArrow(
        _resolve_chunk_boundaries,
        StructType([*key, *StructType.fromDDL("back_at_start int, back_at_end int")]),
    )
    start = expr("start - back_at_start")
    end = expr("end - back_at_end")
    trace = make_batched_udf(partial(_trace, tokenizer), "token_ids array<int>")
    traced = chunks.join(cuts, ["document", "number"]).select(
        "document.*",
        "number",
        trace(substring("text", start + 1, end - start))["token_ids"].alias("ids"),
    )
    in_order = sort_array(collect_list(struct("number", "ids")))
    return traced.groupBy(*DOCUMENT_KEY).agg(
        flatten(in_order["ids"]).alias("token_ids")
    )


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.StructArray:
    return _trace(tokenizer, pa.array(tokenizer.normalize(texts), pa.string()))


def _encode_and_verify(tokenizer: Tokenizer, texts: pa.Array) -> pa.StructArray:
    paths = _encode(tokenizer, texts).field("token_ids")
    same = pc.equal(pa.array(tokenizer.texts(paths), texts.type), texts)
    return pa.StructArray.from_arrays([paths, same], ["token_ids", "round_trip"])


def _trace(tokenizer: Tokenizer, normalized: pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays([tokenizer.trace(normalized)], ["token_ids"])


def _split_into_chunks(tokenizer: Tokenizer, size: int, texts: pa.Array) -> list[tuple]:
    """Each text's chunks, with as much text on either side as a piece can reach."""
    reach = tokenizer.vocabulary.longest

    def chunks(text: str) -> Iterator[tuple]:
        for start in range(0, max(len(text), 1), size):
            first = max(start - reach, 0)
            end = min(start + size, len(text))
            yield text[first : end + reach], start - first, end - first

    return [(list(chunks(text)),) for text in tokenizer.normalize(texts)]


def _compute_chunk_matrices(
    tokenizer: Tokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vocabulary, backs, matrices = tokenizer.vocabulary, [], []
        for chunk in zip(batch["text"], batch["start"], batch["end"]):
            text, start, end = (value.as_py() for value in chunk)
            backs.append(
                [
                    back
                    for back, _ in lattice.get_candidate_states(vocabulary, text, start)
                ]
            )
            matrices.append(
                lattice.compute_transfer_matrix(vocabulary, text, start, end).ravel()
            )
        yield (
            batch.select(["document", "number"])
            .append_column("backs", pa.array(backs, pa.list_(pa.int32())))
            .append_column("matrix", pa.array(matrices, pa.list_(pa.float64())))
        )


def _resolve_chunk_boundaries(chunks: pa.Table) -> pa.Table:
    """For each chunk of one document, how far before its two cuts the pieces on them start."""
    chunks = chunks.sort_by("number")
    backs = chunks["backs"].to_pylist()
    flat = (matrix.values.to_numpy() for matrix in chunks["matrix"])
    states = lattice.decode_boundary_states(
        [m.reshape(len(own), -1) for m, own in zip(flat, backs)]
    )
    chosen = pa.array(
        [*(own[state] for own, state in zip(backs, states)), 0], pa.int32()
    )
    return (
        chunks.select(["document", "number"])
        .append_column("back_at_start", chosen[:-1])
        .append_column("back_at_end", chosen[1:])
    )


def _decode(tokenizer: Tokenizer, paths: pa.ListArray) -> list[tuple]:
    return [(text,) for text in tokenizer.texts(paths)]


def _parse_protobuf_fields(message: bytes) -> dict[int, int | bytes]:
    """The last value of each field of a protocol buffer message."""
    stream = BytesIO(message)

    def varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 128 else byte - 128 + 128 * varint()

    fields = {}
    while stream.tell() < len(message):
        number, wire_type = divmod(varint(), 8)
        width = {1: 8, 5: 4}.get(wire_type)
        fields[number] = varint() if wire_type == 0 else stream.read(width or varint())
    return fields
