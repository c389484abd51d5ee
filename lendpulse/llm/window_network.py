"""A small neural network that predicts a token from its left and right context, excluding the token itself."""

from typing import NamedTuple

import numpy as np

from lendpulse.llm.token_tree import PAD_ID, TreePaths, TokenTree

# Number of context tokens on each side of the target.
CONTEXT_RADIUS = 2

_CONTEXT_OFFSETS = [
    offset for offset in range(2 * CONTEXT_RADIUS + 1) if offset != CONTEXT_RADIUS
]
# Adagrad's per-layer learning rates, and the initial squared-gradient accumulator for every row.
_LEARNING_RATES = (0.5, 0.07, 0.07, 0.07, 0.07, 0.2)
_INITIAL_ACCUMULATOR = 0.3
# Clip log-odds at this value to stay within the normal float32 range.
_MAX_MARGIN = 60
_BLOCK_ROWS = 256
_IDENTITY_2X2 = np.eye(2, dtype=np.float32)

SparseUpdate = tuple[np.ndarray, np.ndarray]


class NetworkShape(NamedTuple):
    """The token tree and the embedding, hidden and code (fork input) dimensions, which must be even."""

    tree: TokenTree
    embedding: int = 12
    hidden: int = 32
    code: int = 8

    @property
    def layers(self) -> list[tuple[int, int]]:
        """The shapes of the embeddings, hidden weights and bias, output weights and bias, and fork weights."""
        input_dim = len(_CONTEXT_OFFSETS) * self.embedding
        output_dim = self.code + len(self.tree.sizes)
        dense = [
            (input_dim, self.hidden),
            (1, self.hidden),
            (self.hidden, output_dim),
            (1, output_dim),
        ]
        return [
            (self.tree.symbol_rows, self.embedding),
            *dense,
            (self.tree.fork_rows, self.code),
        ]

    def unpack(
        self, parameters: np.ndarray
    ) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Split a flat parameter vector into views of the layers and their per-row squared-gradient accumulators."""
        shapes = [*self.layers, *((rows,) for rows, _ in self.layers)]
        ends = np.cumsum([np.prod(shape) for shape in shapes])
        parts = [
            part.reshape(shape)
            for part, shape in zip(np.split(parameters, ends[:-1]), shapes, strict=True)
        ]
        return parts[: len(self.layers)], parts[len(self.layers) :]

    def initial(self, seed: int) -> np.ndarray:
        """Initialize parameters to predict each token from its band's frequency, regardless of context."""
        rng = np.random.default_rng(seed)
        parameters = np.zeros(
            sum(rows * (columns + 1) for rows, columns in self.layers), np.float32
        )
        (embeddings, hidden_weights, _, output_weights, output_bias, _), _ = (
            self.unpack(parameters)
        )
        embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
        hidden_weights[:] = rng.normal(
            0, len(hidden_weights) ** -0.5, hidden_weights.shape
        )
        output_weights[:, : self.code] = rng.normal(
            0, len(output_weights) ** -0.5, (self.hidden, self.code)
        )
        output_bias[0, self.code :] = np.log(self.tree.uses / self.tree.uses.sum())
        return parameters


class _ForwardPass(NamedTuple):
    """Cached activations. `outputs` has one column per token: its code vector, then unnormalized band probabilities."""

    symbols: np.ndarray
    windows: np.ndarray
    hidden: np.ndarray
    outputs: np.ndarray
    paths: TreePaths
    codes: np.ndarray
    forks: np.ndarray
    margins: np.ndarray

    @property
    def own_bands(self) -> np.ndarray:
        """The index of each token's target band in the flattened band probabilities."""
        return self.paths.bands * len(self.windows) + np.arange(len(self.windows))


class WindowNetwork:
    """Context embeddings followed by one ReLU layer and a hierarchical softmax.

    The output layer produces band probabilities and a code vector that feeds the binary classifier at each fork. The
    methods take a sequence of token ids and predict all except padding and the `CONTEXT_RADIUS` ids at either end.
    """

    def __init__(self, shape: NetworkShape, parameters: np.ndarray):
        self.shape = shape
        self.parameters = parameters.copy()
        self._layers, self._squares = shape.unpack(self.parameters)

    def _forward(self, token_ids: np.ndarray) -> _ForwardPass:
        (
            embeddings,
            hidden_weights,
            hidden_bias,
            output_weights,
            output_bias,
            fork_weights,
        ) = self._layers
        tree = self.shape.tree
        code_dim = self.shape.code
        targets = token_ids[CONTEXT_RADIUS:-CONTEXT_RADIUS]
        symbols = tree.symbols(token_ids)
        context = np.stack(
            [symbols[offset : offset + len(targets)] for offset in _CONTEXT_OFFSETS],
            axis=1,
        )
        windows = embeddings.take(context, axis=0).reshape(len(targets), -1)
        hidden = _blocked_matmul(windows, hidden_weights)
        hidden_blocks = hidden.reshape(len(_as_blocks(hidden)), -1)
        hidden_blocks += np.tile(hidden_bias, hidden_blocks.shape[1] // hidden.shape[1])
        _clamp_min_inplace(hidden_blocks, 0)
        # Use one column per token so that the softmax vectorizes over long rows.
        outputs = output_weights.T @ hidden.T
        outputs += output_bias.T
        band_scores = outputs[code_dim:]
        band_scores -= band_scores.max(axis=0)
        np.exp(_clamp_min_inplace(band_scores, -_MAX_MARGIN), out=band_scores)

        paths = tree.paths(np.maximum(targets, PAD_ID + 1))
        codes = paths.to_forks(outputs[:code_dim].T)
        forks = fork_weights.take(paths.forks, axis=0)
        return _ForwardPass(
            symbols,
            windows,
            hidden,
            outputs,
            paths,
            codes,
            forks,
            _rowwise_dot(codes, forks) * paths.sides,
        )

    def log_probabilities(self, token_ids: np.ndarray) -> np.ndarray:
        """Return each token's log-probability given its context, or 0 for padding."""
        forward = self._forward(token_ids)
        band_scores = forward.outputs[self.shape.code :]
        abs_margins = np.abs(forward.margins)
        fork_log_probs = (forward.margins - abs_margins) / 2 - np.log(
            1 + np.exp(-abs_margins)
        )
        band_log_probs = np.log(
            band_scores.take(forward.own_bands) / band_scores.sum(axis=0)
        )
        path_log_probs = np.bincount(
            forward.paths.to_forks(np.arange(len(band_log_probs))),
            fork_log_probs,
            len(band_log_probs),
        )
        return (band_log_probs + path_log_probs) * (
            token_ids[CONTEXT_RADIUS:-CONTEXT_RADIUS] != PAD_ID
        )

    def gradient(self, token_ids: np.ndarray) -> list[SparseUpdate]:
        """Return the gradient of the total negative log-likelihood as `(row indices, values)` for each layer."""
        embeddings, hidden_weights, _, output_weights, _, fork_weights = self._layers
        forward = self._forward(token_ids)
        code_dim = self.shape.code
        grad_outputs = forward.outputs
        mask = (token_ids[CONTEXT_RADIUS:-CONTEXT_RADIUS] != PAD_ID).astype(
            output_weights.dtype
        )
        grad_bands = grad_outputs[code_dim:]
        grad_bands *= mask / grad_bands.sum(axis=0)
        grad_bands.ravel()[forward.own_bands] -= mask
        odds = np.exp(-_clamp_min_inplace(-forward.margins, -_MAX_MARGIN))
        errors = _repeat_columns(
            forward.paths.to_forks(-mask) * forward.paths.sides / (1 + odds), code_dim
        )
        grad_outputs[:code_dim] = forward.paths.to_tokens(
            np.multiply(forward.forks, errors, out=forward.forks)
        ).T
        grad_forks = _to_sparse_update(
            forward.paths.forks,
            np.multiply(errors, forward.codes, out=errors),
            len(fork_weights),
        )

        grad_output_layer = (
            _sum_outer_products(forward.hidden, grad_outputs.T),
            grad_outputs @ mask,
        )
        grad_hidden = _blocked_matmul(grad_outputs.T, output_weights.T)
        grad_hidden *= forward.hidden > 0
        grad_hidden_layer = (
            _sum_outer_products(forward.windows, grad_hidden),
            mask @ grad_hidden,
        )
        grad_inputs = np.zeros(
            (len(token_ids), self.shape.embedding), output_weights.dtype
        )
        for offset, weights in zip(
            _CONTEXT_OFFSETS,
            hidden_weights.reshape(len(_CONTEXT_OFFSETS), self.shape.embedding, -1),
            strict=True,
        ):
            grad_inputs[offset : offset + len(mask)] += _blocked_matmul(
                grad_hidden, weights.T
            )
        return [
            _to_sparse_update(forward.symbols, grad_inputs, len(embeddings)),
            *(
                (np.arange(len(values)), values)
                for values in np.atleast_2d(*grad_hidden_layer, *grad_output_layer)
            ),
            grad_forks,
        ]

    def learn(self, token_ids: np.ndarray) -> None:
        """Take one Adagrad step, updating only the rows used by this sequence."""
        updates = zip(
            self._layers,
            self._squares,
            _LEARNING_RATES,
            self.gradient(token_ids),
            strict=True,
        )
        for layer, accumulator, learning_rate, (rows, values) in updates:
            accumulator[rows] = sum_squares = (
                accumulator[rows] + _rowwise_dot(values, values) / layer.shape[1]
            )
            values *= _repeat_columns(
                -learning_rate / np.sqrt(sum_squares + _INITIAL_ACCUMULATOR),
                layer.shape[1],
            )
            values += layer.take(rows, axis=0)
            # Viewing each row as one void element makes the write-back much faster than indexing the 2D array.
            layer.view(f"V{layer.strides[0]}").ravel()[rows] = values.view(
                f"V{layer.strides[0]}"
            ).ravel()


def _as_blocks(rows: np.ndarray) -> np.ndarray:
    """View rows as blocks small enough for BLAS to multiply without copying, or as one block if they split unevenly."""
    return rows.reshape(
        -1, len(rows) if len(rows) % _BLOCK_ROWS else _BLOCK_ROWS, rows.shape[1]
    )


def _blocked_matmul(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (_as_blocks(rows) @ np.ascontiguousarray(weights)).reshape(len(rows), -1)


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (_as_blocks(left).mT @ _as_blocks(right)).sum(axis=0)


def _clamp_min_inplace(values: np.ndarray, min_value: float) -> np.ndarray:
    """Clamp values to at least `min_value`, in place. NumPy only vectorizes `maximum` between two arrays."""
    return np.maximum(
        values, np.full(values.shape[-1], min_value, values.dtype), out=values
    )


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


def _repeat_columns(values: np.ndarray, width: int) -> np.ndarray:
    """Repeat each value across `width` columns. For rows this short, a matmul on pairs is faster than broadcasting."""
    pairs = (
        np.concatenate([values, values[:1]]) if len(values) % 2 else values
    ).reshape(-1, 2)
    return (pairs @ _IDENTITY_2X2.repeat(width, axis=1)).reshape(-1, width)[
        : len(values)
    ]


def _scatter_add(rows: np.ndarray, values: np.ndarray, n_rows: int) -> np.ndarray:
    """Sum `values` by row index into `n_rows` rows. Viewing them as complex numbers halves the number of additions."""
    pairs = values.view(np.result_type(values, 1j))
    sums = np.zeros((n_rows, pairs.shape[1]), pairs.dtype)
    for total, column in zip(sums.T, pairs.T, strict=True):
        np.add.at(total, rows, column)
    return sums.view(values.dtype)


def _to_sparse_update(
    rows: np.ndarray, values: np.ndarray, n_rows: int
) -> SparseUpdate:
    is_used = np.zeros(n_rows, bool)
    positions = np.empty(n_rows, np.intp)
    is_used[rows] = True
    unique_rows = np.flatnonzero(is_used)
    positions[unique_rows] = np.arange(len(unique_rows))
    return unique_rows, _scatter_add(positions.take(rows), values, len(unique_rows))
