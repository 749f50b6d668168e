"""Helpers for building synthetic test documents."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.frames import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Output and intermediate column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMNS = """
    anchor bucket chunk component consensus copies count data digest document end fingerprint first
    found group host Kept line lot node number owner path rank removed removed_lines row score shard
    SIZE spans start taken target term token_ids toxic quality weight odd.name
""".split()


def documents(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_df(spark, DOCUMENT_SCHEMA, *rows)


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create documents from `texts` with sequential ids from 0, spread across several partitions."""
    return documents(spark, *enumerate(texts)).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column with the literal value "mine" for each name in `CONFLICTING_COLUMNS`."""
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def assert_extra_columns_preserved(
    result: DataFrame, *overwritten_columns: str
) -> None:
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    row = result.first()
    assert {
        row[name]
        for name in CONFLICTING_COLUMNS
        if name.lower() not in overwritten_columns
    } == {"mine"}


def random_words(rng: Random, count: int) -> list[str]:
    syllables = "ka lo mi ne su ta ri vo pe du sha tre qui ña ü".split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def random_sentence(rng: Random, num_words: int = 30) -> str:
    return " ".join(random_words(rng, num_words)).capitalize() + "."


def random_text(rng: Random, num_lines: int = 4) -> str:
    return "\n".join(random_sentence(rng) for _ in range(num_lines))


def mutate_text(rng: Random, text: str, num_changes: int = 1) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = random_words(rng, 1)[0] + "x"
    return " ".join(words)


def reference_connected_components(nodes: list, has_edge) -> dict:
    """Map each node to the smallest node in its connected component by checking all pairs."""
    components = {node: node for node in nodes}
    for a in nodes:
        for b in nodes:
            if components[a] != components[b] and has_edge(a, b):
                low, high = sorted((components[a], components[b]))
                components = {
                    node: low if root == high else root
                    for node, root in components.items()
                }
    return components
