"""An adaptive range coder for token ids that mixes the predictions of orders 0, 1 and 2.

A block of ids is split into *lanes*, which are coded in lockstep so that each step is a few vectorised operations.
Every lane has its own coding interval, but all lanes update a shared model, which is reset for each block.

The interval's bounds are integers below 2 ** 53 stored as doubles, which is exact and makes division much faster.
"""

import math

import numpy as np

# The interval spans three digits, and is renormalised by one digit whenever it becomes narrower than two.
DIGIT_BITS = 16
RADIX = float(1 << DIGIT_BITS)
WINDOW_DIGITS = 3
# A probability is an order's weight in the mixture times the id's share within that order.
WEIGHT_TOTAL = 1 << 10
SHARE_TOTAL = 1 << 20
MAX_SYMBOLS = SHARE_TOTAL // 4
ORDER_2_BITS = 17
ORDER_2, ORDER_1, ORDER_0 = range(3)
# Mixture weights are learnt per mixer context: the confidence of the two predictions (4 by 4), whether they agree (2),
# and which order coded the lane's previous id (3).
NUM_MIXER_CONTEXTS = 4 * 4 * 2 * 3


def _quantise_counts(counts: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Split `total` in proportion to the counts along the last axis. Returns flattened starts and sizes (at least 1)."""
    num_bins = counts.shape[-1]
    ends = np.cumsum(counts, axis=-1)
    ends = (ends * ((total - num_bins) / ends[..., -1:])).astype(np.int32) + np.arange(
        1, num_bins + 1, dtype=np.int32
    )
    sizes = np.diff(ends, prepend=np.int32(0))
    return (ends - sizes).ravel(), sizes.ravel()


def _take_unchecked(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return `table[indices]`, skipping the bounds check that accounts for half the lookup time."""
    return table.take(indices, mode="clip")


class _MixtureModel:
    """The adaptive model, which the encoder and decoder update identically.

    Orders 2 and 1 predict the id that has usually followed the previous two ids and the previous id respectively, with
    a confidence of 0 to 3 that rises on hits and falls on misses. Order 0 counts the ids that neither predicted. An
    order's weight is how often it coded the id in the same mixer context.
    """

    def __init__(self, num_symbols: int, lanes: int):
        # An entry packs an id above two confidence bits. Order 2 hashes into the first part, and order 1 uses the rest.
        self.entries = np.zeros((1 << ORDER_2_BITS) + num_symbols, np.int32)
        self.slots = np.zeros((2, lanes), np.intp)
        self.last_ids = np.zeros(lanes, np.int32)
        self.last_orders = np.zeros(lanes, np.int8)
        # Share 0 is a correct prediction, which gets its order's full weight. Share i + 1 is id i within order 0.
        self.share_counts = np.zeros(num_symbols + 1, np.int32)
        self.case_counts = np.zeros(3 * NUM_MIXER_CONTEXTS, np.int64)
        self.step, self.next_refresh = 0, 0

    def _refresh(self) -> None:
        """Rebuild the intervals from the counts. Refreshes become less frequent as the counts stabilise."""
        starts, self.weights = _quantise_counts(
            2 * self.case_counts.reshape(-1, 3) + 1, WEIGHT_TOTAL
        )
        self.order_starts = starts * SHARE_TOTAL
        starts, sizes = _quantise_counts(
            16 * self.share_counts[1:].astype(np.int64) + 1, SHARE_TOTAL
        )
        self.share_starts, self.share_sizes = np.insert(starts, 0, 0), np.insert(
            sizes, 0, SHARE_TOTAL
        )
        self.next_refresh, self.id_at = self.step + min(self.step + 1, 256), None

    def predict(self) -> None:
        """Look up every lane's predictions and mixer context."""
        if self.step == self.next_refresh:
            self._refresh()
        self.found = _take_unchecked(self.entries, self.slots)
        self.guesses, self.confidence = self.found >> 2, self.found.astype(np.int8) & 3
        agree = (self.guesses[0] == self.guesses[1]).view(np.int8)
        mixer_context = (
            self.last_orders * 32
            + self.confidence[0] * 8
            + self.confidence[1] * 2
            + agree
        )
        self.first_cases = mixer_context.astype(np.intp) * 3

    def ids_at(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ids whose intervals contain `targets`, followed by the result of calling `learn` on them."""
        if self.id_at is None:
            num_symbols = len(self.share_sizes) - 1
            self.id_at = np.repeat(
                np.arange(num_symbols, dtype=np.min_scalar_type(num_symbols)),
                self.share_sizes[1:],
            )
        past_order_2 = targets >= _take_unchecked(
            self.order_starts[ORDER_1:], self.first_cases
        )
        offsets = targets - _take_unchecked(
            self.order_starts[ORDER_0:], self.first_cases
        )
        order_0_ids = _take_unchecked(
            self.id_at,
            (
                offsets / _take_unchecked(self.weights[ORDER_0:], self.first_cases)
            ).astype(np.intp),
        )
        order_0_ids = order_0_ids.astype(np.int32)
        predicted_ids = (
            self.guesses[0] + (self.guesses[1] - self.guesses[0]) * past_order_2
        )
        ids = order_0_ids + (predicted_ids - order_0_ids) * (offsets < 0)
        return ids, *self.learn(ids)

    def learn(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each id's interval, out of WEIGHT_TOTAL * SHARE_TOTAL, then update the model.

        An id is coded by the highest order that predicts it.
        """
        missed = self.guesses != ids
        both_missed = missed[0] & missed[1]
        orders = missed[0].view(np.int8) + both_missed.view(np.int8)
        weight_idx = self.first_cases + orders
        share_idx = ((ids + 1) * both_missed).astype(np.intp)
        weights = _take_unchecked(self.weights, weight_idx)
        starts = _take_unchecked(
            self.order_starts, weight_idx
        ) + weights * _take_unchecked(self.share_starts, share_idx)
        sizes = weights * _take_unchecked(self.share_sizes, share_idx)
        self.case_counts += np.bincount(weight_idx, minlength=len(self.case_counts))
        np.add.at(self.share_counts, share_idx, np.int32(1))

        confidence_delta = (~missed & (self.confidence < 3)).view(
            np.int8
        ) - missed.view(np.int8)
        # A miss at zero confidence replaces the prediction. When lanes share a slot, the last write wins.
        replace_mask = ((self.confidence + confidence_delta) >> 7).astype(np.int32)
        updated_entries = self.found + confidence_delta
        self.entries[self.slots.ravel()] = (
            updated_entries ^ ((ids * 4 ^ updated_entries) & replace_mask)
        ).ravel()
        context_hashes = (self.last_ids * 0x2F0B4C47 + ids).view(np.uint32) * np.uint32(
            0x9E3779B1
        )
        self.slots[0], self.slots[1] = context_hashes >> (32 - ORDER_2_BITS), ids + (
            1 << ORDER_2_BITS
        )
        self.last_ids, self.last_orders, self.step = ids, orders, self.step + 1
        return starts, sizes


def _choose_block_shape(count: int) -> tuple[int, int]:
    """Return a block's lane and step counts. More lanes are faster, but each costs three digits and a cold start."""
    steps = math.isqrt(count) // 4 + 1
    return -(-count // steps), steps


def _unit_widths(widths: np.ndarray) -> np.ndarray:
    return np.floor(widths * (1 / (WEIGHT_TOTAL * SHARE_TOTAL)))


def encode(ids: np.ndarray, num_symbols: int) -> bytes:
    """Compress a block of ids in the range [0, `num_symbols`)."""
    if (
        not 0 < num_symbols <= MAX_SYMBOLS
        or ids.max(initial=0) >= num_symbols
        or ids.min(initial=0) < 0
    ):
        raise ValueError(
            f"ids must lie in [0, symbols), with at most {MAX_SYMBOLS} symbols"
        )
    lanes, steps = _choose_block_shape(len(ids))
    if not lanes:
        return b""
    ids_by_step = (
        np.pad(ids, (0, lanes * steps - len(ids)))
        .reshape(lanes, steps)
        .T.astype(np.int32, order="C")
    )
    model, lows, widths = (
        _MixtureModel(num_symbols, lanes),
        np.zeros(lanes),
        np.full(lanes, RADIX**WINDOW_DIGITS),
    )
    # Digit d of lane l is at index d * lanes + l. An id takes at most two digits.
    digits, next_positions, emitted = (
        np.zeros((2 * steps + WINDOW_DIGITS) * lanes, np.int32),
        np.arange(lanes),
        [],
    )

    def emit_digits(lane_ids: np.ndarray) -> np.ndarray:
        low = _take_unchecked(lows, lane_ids)
        positions = _take_unchecked(next_positions, lane_ids)
        digits[positions] = top_digit = np.floor(low * RADIX**-2)
        lows[lane_ids], next_positions[lane_ids] = (
            low - top_digit * RADIX**2
        ) * RADIX, positions + lanes
        return positions.astype(np.int32)

    for step_ids in ids_by_step:
        model.predict()
        starts, sizes = model.learn(step_ids)
        units = _unit_widths(widths)
        lows += units * starts
        widths = units * sizes
        while len(renorm_lanes := np.flatnonzero(widths < RADIX**2)):
            emitted.append(emit_digits(renorm_lanes))
            widths[renorm_lanes] *= RADIX
    for _ in range(WINDOW_DIGITS):
        emit_digits(np.arange(lanes))

    # An emitted digit may have overflowed, so propagate its carry to the lane's previous digit.
    digits = digits[: next_positions.max()]
    while len(carry_positions := np.flatnonzero(digits >> DIGIT_BITS)):
        digits[carry_positions] -= 1 << DIGIT_BITS
        digits[carry_positions - lanes] += 1
    # Store the digits in the order that the decoder, which runs one window ahead, will read them.
    read_order = (
        np.concatenate([np.arange(-WINDOW_DIGITS * lanes, 0, dtype=np.int32), *emitted])
        + WINDOW_DIGITS * lanes
    )
    return digits[read_order].astype("<u2").tobytes()


def decode(payload: bytes, count: int, num_symbols: int) -> np.ndarray:
    """Decompress `count` ids from a payload produced by `encode`."""
    lanes, steps = _choose_block_shape(count)
    ids_by_step = np.empty((steps, lanes), np.int32)
    if not lanes:
        return ids_by_step.ravel()
    digits = np.frombuffer(payload, "<u2")
    cursor = WINDOW_DIGITS * lanes
    model = _MixtureModel(num_symbols, lanes)
    offsets = np.zeros(lanes)
    widths = np.full(lanes, RADIX**WINDOW_DIGITS)
    for initial_digits in digits[:cursor].reshape(WINDOW_DIGITS, lanes):
        offsets = offsets * RADIX + initial_digits

    for step in range(steps):
        model.predict()
        units = _unit_widths(widths)
        ids_by_step[step], starts, sizes = model.ids_at(
            (offsets / units).astype(np.int32)
        )
        offsets -= units * starts
        widths = units * sizes
        while len(renorm_lanes := np.flatnonzero(widths < RADIX**2)):
            offsets[renorm_lanes] = (
                _take_unchecked(offsets, renorm_lanes) * RADIX
                + digits[cursor : cursor + len(renorm_lanes)]
            )
            widths[renorm_lanes] *= RADIX
            cursor += len(renorm_lanes)
    return ids_by_step.T.ravel()[:count]
