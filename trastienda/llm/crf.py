"""A linear-chain conditional random field (CRF) with binary labels, 0 and 1."""

from dataclasses import dataclass

import numpy as np

_TRAINING_STEPS = 300


@dataclass(frozen=True)
class Chain:
    """A binary linear-chain CRF.

    The emission score is `features @ weights` for label 1 and zero for label 0.
    `transitions[a, b]` is the score for a transition from label a to label b.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray) -> list[bool]:
        """Return the highest-scoring labels for one sequence using Viterbi. Ties resolve to 0."""
        if not len(features):
            return []
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        first_emission, *remaining_emissions = (features @ self.weights).tolist()
        best_0 = 0.0
        best_1 = first_emission
        backpointers = []
        for emission in remaining_emissions:
            backpointers.append(
                (
                    best_1 + trans_10 > best_0 + trans_00,
                    best_1 + trans_11 > best_0 + trans_01,
                )
            )
            best_0, best_1 = (
                max(best_0 + trans_00, best_1 + trans_10),
                max(best_0 + trans_01, best_1 + trans_11) + emission,
            )
        labels = [best_1 > best_0]
        for prev_labels in reversed(backpointers):
            labels.append(prev_labels[labels[-1]])
        return labels[::-1]

    def marginals(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward on a batch of equal-length sequences.

        Returns each item's marginal probability of label 1 and the expected transition counts.
        """
        scores = features @ self.weights
        emissions = np.stack([np.zeros_like(scores), scores], axis=-1)
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for step in range(1, emissions.shape[1]):
            incoming = forward[:, step - 1, :, None] + self.transitions
            forward[:, step] += np.logaddexp(incoming[:, 0], incoming[:, 1])
            outgoing = (
                self.transitions + (emissions[:, -step] + backward[:, -step])[:, None]
            )
            backward[:, -step - 1] = np.logaddexp(outgoing[..., 0], outgoing[..., 1])
        backward -= np.logaddexp(*forward[:, -1].T)[:, None, None]
        pair_log_probs = (
            forward[:, :-1, :, None]
            + self.transitions
            + (emissions + backward)[:, 1:, None]
        )
        return np.exp(forward + backward)[..., 1], np.exp(pair_log_probs).sum(
            axis=(0, 1)
        )

    def trained(self, features: np.ndarray, labels: np.ndarray, pull: float) -> "Chain":
        """Return the MAP fit to labelled sequences, under a Gaussian prior centred on this model.

        `pull` is the L2 regularisation strength. Optimises with resilient backpropagation (Rprop):
        a parameter's step size grows while its gradient keeps the same sign.
        """
        observed_counts = np.zeros((2, 2))
        np.add.at(observed_counts, (labels[:, :-1], labels[:, 1:]), 1)
        prior = np.concatenate([self.weights, self.transitions.ravel()])
        model, params = self, prior
        step_sizes = np.full(len(prior), 0.1)
        prev_grad = np.zeros(len(prior))
        for _ in range(_TRAINING_STEPS):
            probs, expected_counts = model.marginals(features)
            weight_grad = np.tensordot(labels - probs, features, 2)
            grad = np.concatenate(
                [weight_grad, (observed_counts - expected_counts).ravel()]
            ) - pull * (params - prior)
            step_sizes = np.minimum(
                step_sizes * np.where(grad * prev_grad < 0, 0.5, 1.2), 1.0
            )
            params = params + step_sizes * np.sign(grad)
            prev_grad = grad
            model = Chain(params[:-4], params[-4:].reshape(2, 2))
        return model
