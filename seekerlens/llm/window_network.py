"""A small neural network that predicts a masked word's class from its left and right context."""

import numpy as np

CONTEXT_RADIUS = 2
CONTEXT_OFFSETS = np.array([*range(-CONTEXT_RADIUS, 0), *range(1, CONTEXT_RADIUS + 1)])
EMBEDDING_DIM = 12
HIDDEN_DIM = 32


class WindowNetwork:
    """Context word embeddings followed by one hidden ReLU layer and a softmax.

    All layers are views of the flat `weights` vector, so they can be optimised and averaged
    together. Activations have one column per word, which keeps NumPy's inner loops long.
    """

    def __init__(
        self, vocab_size: int, num_classes: int, weights: np.ndarray | None = None
    ):
        shapes = [
            (vocab_size, EMBEDDING_DIM),
            (HIDDEN_DIM, len(CONTEXT_OFFSETS) * EMBEDDING_DIM),
            (HIDDEN_DIM, 1),
            (num_classes, HIDDEN_DIM),
            (num_classes, 1),
        ]
        ends = np.cumsum([rows * columns for rows, columns in shapes])
        self.weights = np.zeros(ends[-1], np.float32) if weights is None else weights
        (
            self.embeddings,
            self.hidden,
            self.hidden_bias,
            self.output,
            self.output_bias,
        ) = (
            part.reshape(shape)
            for part, shape in zip(np.split(self.weights, ends[:-1]), shapes)
        )

    @staticmethod
    def untrained(
        vocab_size: int, class_priors: np.ndarray, seed: int
    ) -> "WindowNetwork":
        """Initialise a network that predicts `class_priors` for every context."""
        rng = np.random.default_rng(seed)
        network = WindowNetwork(vocab_size, len(class_priors))
        network.embeddings[:] = rng.normal(0, 0.1, network.embeddings.shape)
        network.hidden[:] = rng.normal(
            0, network.hidden.shape[1] ** -0.5, network.hidden.shape
        )
        network.output_bias[:, 0] = np.log(class_priors)
        return network

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each target class, given its row of `contexts`."""
        *_, logits = self._forward(contexts)
        target_logits = logits[targets, np.arange(len(targets))]
        return target_logits - np.log(np.exp(logits, out=logits).sum(0))

    def gradient(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean cross-entropy loss, in the same layout as `weights`."""
        embedded, activations, logits = self._forward(contexts)
        d_logits = np.exp(logits, out=logits)
        d_logits *= 1 / (d_logits.sum(0) * len(targets))
        d_logits[targets, np.arange(len(targets))] -= 1 / len(targets)
        d_hidden = (self.output.T @ d_logits) * (activations > 0)

        grads = WindowNetwork(
            len(self.embeddings), len(self.output), np.zeros_like(self.weights)
        )
        grads.output[:], grads.output_bias[:, 0] = (
            d_logits @ activations.T,
            d_logits.sum(1),
        )
        grads.hidden[:], grads.hidden_bias[:, 0] = d_hidden @ embedded, d_hidden.sum(1)
        d_embedded = (self.hidden.T @ d_hidden).reshape(
            len(CONTEXT_OFFSETS), EMBEDDING_DIM, -1
        )
        context_ids = contexts.T.ravel()
        for dim, column in enumerate(grads.embeddings.T):
            np.add.at(column, context_ids, d_embedded[:, dim].ravel())
        return grads.weights

    def _forward(
        self, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        embedded = self.embeddings.take(contexts.ravel(), axis=0).reshape(
            len(contexts), -1
        )
        activations = np.maximum(self.hidden @ embedded.T + self.hidden_bias, 0)
        logits = self.output @ activations
        logits += self.output_bias
        logits -= logits.max(0)
        return embedded, activations, logits
