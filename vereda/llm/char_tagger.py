"""A character-level BiLSTM-CRF tagger in NumPy.

The model follows Lample et al., "Neural architectures for named entity recognition" (2016), which couples the
input and forget gates. Each cell therefore has an input gate, an output gate and a candidate state.

Each character is represented by its first UTF-8 byte, which indicates the script for non-ASCII text. Its embedding
is the sum of a class embedding and a per-character one, so characters unseen in training behave like their class.

Arrays are indexed by (position, feature, window), so each time step is one small matrix product over many windows.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from vereda.llm import crf

# No UTF-8 character starts with this byte. Its embedding is zero, so a zero LSTM state stays zero.
PADDING = 0x80

# Character classes: lowercase or non-ASCII, uppercase, digit, whitespace, and other.
_CHAR_CLASS_PREDICATES = (
    lambda byte: byte.islower() or not byte.isascii(),
    bytes.isupper,
    bytes.isdigit,
    bytes.isspace,
    bool,
)
_CHAR_CLASSES = np.array(
    [
        [predicate(bytes([value])) for predicate in _CHAR_CLASS_PREDICATES].index(True)
        for value in range(256)
    ]
)
# A window's loss is clipped to this range when used as its sampling weight for hard example mining.
_DIFFICULTY_RANGE = (0.001, 1.0)


@dataclass(frozen=True)
class TrainingConfig:
    """Model dimensions and training hyperparameters."""

    embedding: int = 6
    hidden: int = 12
    steps: int = 640
    batch: int = 50
    rate: float = 0.03
    seed: int = 0


class _ForwardCache(NamedTuple):
    """Activations for both directions. A step's ``inputs`` are the previous hidden state, embedding and bias term."""

    inputs: np.ndarray
    gates: np.ndarray
    cells: np.ndarray


class Tagger(NamedTuple):
    """Model weights. ``gates`` and ``readout`` hold one matrix per direction."""

    classes: np.ndarray
    characters: np.ndarray
    gates: np.ndarray
    readout: np.ndarray
    bias: np.ndarray
    moves: np.ndarray

    @classmethod
    def untrained(
        cls, num_span_types: int, config: TrainingConfig = TrainingConfig()
    ) -> "Tagger":
        """Return a randomly initialized tagger that predicts the outside tag for every character."""
        rng = np.random.default_rng(config.seed)
        hidden_size = config.hidden
        num_tags = crf.begin_tag(num_span_types)
        gates = rng.normal(
            0, 0.2, (2, 3 * hidden_size, hidden_size + config.embedding + 1)
        )
        # Spread the input gate biases so initial memory timescales range from one or two characters to a few dozen.
        gates[:, :hidden_size, -1] = np.linspace(0.5, -1.5, hidden_size)
        class_embeddings = rng.normal(
            0, 0.7, (len(_CHAR_CLASS_PREDICATES), config.embedding)
        )
        char_embeddings = (
            rng.normal(0, 0.7, (256, config.embedding))
            * (_CHAR_CLASSES == _CHAR_CLASSES.max())[:, None]
        )
        bias = 2.0 * (np.arange(num_tags) == crf.OUTSIDE_TAG)
        weights = (
            class_embeddings,
            char_embeddings,
            gates,
            np.zeros((2, num_tags, hidden_size)),
            bias,
            np.zeros((num_tags, num_tags)),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    @property
    def transitions(self) -> np.ndarray:
        return self.moves + crf.build_transition_mask(len(self.moves))

    def _run(self, chars: np.ndarray, remember: bool) -> _ForwardCache:
        """Run the forward pass. ``remember`` caches every step's gates and cell states, which only training needs."""
        (seq_len, num_windows), hidden_size, dtype = (
            chars.shape,
            self.readout.shape[2],
            self.gates.dtype,
        )
        embedding_table = np.vstack(
            [(self.classes[_CHAR_CLASSES] + self.characters).T, np.ones(256, dtype)]
        )
        embedding_table[:, PADDING] = 0
        inputs = np.empty(
            (seq_len + 1, 2, hidden_size + len(embedding_table), num_windows), dtype
        )
        inputs[0, :, :hidden_size] = 0
        embedded = embedding_table.take(chars, axis=1, mode="wrap").swapaxes(0, 1)
        inputs[:seq_len, 0, hidden_size:], inputs[:seq_len, 1, hidden_size:] = (
            embedded,
            embedded[::-1],
        )
        cache_len = seq_len if remember else 1
        gates = np.empty((cache_len, 3, 2, hidden_size, num_windows), dtype)
        cells = np.zeros((cache_len, 2, hidden_size, num_windows), dtype)
        weights = self.gates.reshape(2, 3, hidden_size, -1).swapaxes(0, 1)
        scratch = np.empty_like(cells[0])
        for step in range(seq_len):
            step_gates = gates[step % cache_len]
            cell = cells[step % cache_len]
            prev_cell = cells[(step - 1) % cache_len]
            input_gate, output_gate, candidate = np.tanh(
                np.matmul(weights, inputs[step], out=step_gates), out=step_gates
            )
            # Compute the sigmoid gates from tanh: sigmoid(2x) = (tanh(x) + 1) / 2.
            step_gates[:2] += 1
            step_gates[:2] *= 0.5
            np.add(
                prev_cell,
                np.multiply(
                    np.subtract(candidate, prev_cell, out=scratch),
                    input_gate,
                    out=scratch,
                ),
                out=cell,
            )
            np.multiply(
                output_gate,
                np.tanh(cell, out=scratch),
                out=inputs[step + 1, :, :hidden_size],
            )
        return _ForwardCache(inputs, gates, cells)

    def _read_out(self, cache: _ForwardCache) -> np.ndarray:
        hidden = cache.inputs[1:, :, : self.readout.shape[2]]
        scores = self.readout[0] @ hidden[:, 0]
        scores += self.readout[1] @ hidden[::-1, 1]
        scores += self.bias[:, None]
        return scores

    def scores(self, chars: np.ndarray) -> np.ndarray:
        """Return emission scores indexed by (position, tag, window) for ``chars`` indexed by (position, window)."""
        return self._read_out(self._run(chars, remember=False))

    def losses_and_gradients(
        self, chars: np.ndarray, tags: np.ndarray
    ) -> tuple[np.ndarray, "Tagger"]:
        """Return the CRF loss per window and the gradients of the total loss, using backpropagation through time."""
        (seq_len, num_windows), hidden_size, mask = (
            chars.shape,
            self.readout.shape[2],
            chars != PADDING,
        )
        cache = self._run(chars, remember=True)
        losses, grad_scores, grad_transitions = crf.losses_and_gradients(
            self._read_out(cache), self.transitions, tags, mask
        )
        grad_scores = np.stack(
            [grad_scores, grad_scores[::-1]], axis=1, dtype=self.gates.dtype
        )
        grad_hidden = self.readout.swapaxes(1, 2) @ grad_scores

        input_gate, output_gate, candidate = cache.gates.swapaxes(0, 1)
        tanh_cells = np.tanh(cache.cells)
        prev_cells = np.concatenate([np.zeros_like(cache.cells[:1]), cache.cells[:-1]])
        sigmoid_terms = [
            (input_gate, candidate - prev_cells),
            (output_gate, tanh_cells),
        ]
        grad_gates = np.stack(
            [
                *(2 * gate * (1 - gate) * value for gate, value in sigmoid_terms),
                input_gate * (1 - candidate**2),
            ],
            2,
        )
        grad_gates = grad_gates.reshape(seq_len, 2, 3 * hidden_size, num_windows)
        dh_dc = output_gate * (1 - tanh_cells**2)
        forget_gate = 1 - input_gate
        recurrent_weights = self.gates[:, :, :hidden_size].swapaxes(1, 2)
        grad_cell = np.zeros_like(prev_cells[0])
        grad_state = 0
        for step in reversed(range(seq_len)):
            grad_state = grad_state + grad_hidden[step]
            grad_cell += grad_state * dh_dc[step]
            grad_gates[step] *= np.concatenate(
                [grad_cell, grad_state, grad_cell], axis=1
            )
            grad_state = recurrent_weights @ grad_gates[step]
            grad_cell *= forget_gate[step]

        grad_inputs = self.gates[:, :, hidden_size:-1].swapaxes(1, 2) @ grad_gates
        grad_embedded = (grad_inputs[:, 0] + grad_inputs[::-1, 1]).swapaxes(0, 1)
        grad_chars = np.stack(
            [np.bincount(chars[mask], values[mask], 256) for values in grad_embedded],
            axis=1,
        )
        return losses, Tagger(
            classes=np.eye(len(self.classes))[:, _CHAR_CLASSES] @ grad_chars,
            characters=grad_chars,
            gates=(grad_gates @ cache.inputs[:-1].swapaxes(2, 3)).sum(axis=0),
            readout=(
                grad_scores @ cache.inputs[1:, :, :hidden_size].swapaxes(2, 3)
            ).sum(axis=0),
            bias=grad_scores[:, 0].sum(axis=(0, 2)),
            moves=grad_transitions,
        )


def train(
    chars: np.ndarray,
    tags: np.ndarray,
    num_span_types: int,
    config: TrainingConfig = TrainingConfig(),
) -> Tagger:
    """Train a tagger with Adam on padded windows indexed by (position, window). Empty input leaves it untrained.

    Half of each batch cycles through the windows in order. The other half is sampled in proportion to each window's
    latest loss (hard example mining), so the many easy windows do not dominate the few hard ones.
    """
    tagger = Tagger.untrained(num_span_types, config)
    rng = np.random.default_rng(config.seed)
    first_moments, second_moments = (
        [np.zeros(weights.shape) for weights in tagger] for _ in range(2)
    )
    difficulty = np.full(chars.shape[1], _DIFFICULTY_RANGE[0])
    half_batch = config.batch // 2
    for step in range(1, config.steps + 1 if chars.size else 0):
        round_robin = np.arange(step * half_batch, (step + 1) * half_batch) % len(
            difficulty
        )
        batch = np.append(
            round_robin,
            rng.choice(len(difficulty), half_batch, p=difficulty / difficulty.sum()),
        )
        losses, gradients = tagger.losses_and_gradients(chars[:, batch], tags[:, batch])
        difficulty[batch] = losses.clip(*_DIFFICULTY_RANGE)
        # Average the gradients over the batch and clip their global norm to 1.
        divisor = max(
            config.batch,
            np.sqrt(sum(np.square(gradient).sum() for gradient in gradients)),
        )
        step_size = (
            config.rate
            * min(1, 2 * (1 - (step - 1) / config.steps))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weights, gradient, first_moment, second_moment in zip(
            tagger, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient / divisor - first_moment)
            second_moment += 0.01 * (np.square(gradient / divisor) - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-4)
    return tagger
