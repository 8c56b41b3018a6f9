"""Deficit round-robin scheduling of token queues that any task can resume from any round.

In each round, every active queue adds its quantum to its deficit, emits as many whole tokens as the
deficit allows, and carries the remainder into the next round. The quanta sum to one window. They change
only when a queue is exhausted, which starts a new phase. Within a phase, cumulative credit is linear in
the round number: its integer part is the emitted token count and its fractional part is the deficit.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from stridewatch.llm.batches import concat_ranges

# Fixed-point credit units per token. This scale allows 10^14 tokens per queue without overflow.
UNIT = 2**16


@dataclass(frozen=True)
class RoundRobin:
    """A schedule holding the queue lengths and each phase's first round, initial credits and quanta."""

    lengths: np.ndarray
    first_rounds: np.ndarray
    credits: np.ndarray
    quanta: np.ndarray

    @classmethod
    def plan(
        cls, lengths: Sequence[int], weights: Sequence[float], window_size: int
    ) -> "RoundRobin":
        lengths = np.array(lengths, np.int64)
        weights = np.array(weights, float)
        first_round = 0
        credit = np.zeros_like(lengths)
        phases = []
        while (is_active := credit < lengths * UNIT).any():
            shares = weights * is_active / weights[is_active].sum()
            quanta = np.ceil(shares * window_size * UNIT).astype(np.int64)
            phases.append((first_round, credit, quanta))
            num_rounds = (
                (lengths * UNIT - credit - 1)[is_active] // quanta[is_active]
            ).min() + 1
            first_round = first_round + num_rounds
            credit = credit + num_rounds * quanta
        return cls(lengths, *map(np.array, zip(*phases)))

    def turns(
        self, queues: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split token ranges of the queues into the round-robin turns that emit them.

        Returns each turn's input range index, start offset in its queue, length and position in the
        interleaved output stream.
        """
        first_rounds = self._round_of(queues, starts)
        counts = self._round_of(queues, stops - 1) - first_rounds + 1
        # A queue with a quantum below one token skips most rounds, so look up its rounds per token.
        is_sparse = counts > stops - starts
        counts = np.minimum(counts, stops - starts)
        range_idx = np.repeat(np.arange(len(queues)), counts)
        rounds = concat_ranges(np.where(is_sparse, starts, first_rounds), counts)
        queue_idx = queues[range_idx]
        is_per_token = is_sparse[range_idx]
        rounds[is_per_token] = self._round_of(
            queue_idx[is_per_token], rounds[is_per_token]
        )

        sent_before = self._sent(rounds)
        sent_after = self._sent(rounds + 1)
        turn_queue_idx = (np.arange(len(queue_idx)), queue_idx)
        first_token = np.maximum(sent_before[turn_queue_idx], starts[range_idx])
        length = np.minimum(sent_after[turn_queue_idx], stops[range_idx]) - first_token
        is_earlier_queue = np.arange(len(self.lengths)) < queue_idx[:, None]
        position = (
            np.where(is_earlier_queue, sent_after, sent_before).sum(axis=1)
            + first_token
            - sent_before[turn_queue_idx]
        )
        is_new_turn = (np.diff(rounds, prepend=-1) != 0) | (
            np.diff(range_idx, prepend=-1) != 0
        )
        emit_mask = is_new_turn & (length > 0)
        return (
            range_idx[emit_mask],
            first_token[emit_mask],
            length[emit_mask],
            position[emit_mask],
        )

    def _sent(self, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue has emitted before each of the given rounds."""
        phase = np.searchsorted(self.first_rounds, rounds, "right") - 1
        credit = (
            self.credits[phase]
            + (rounds - self.first_rounds[phase])[:, None] * self.quanta[phase]
        )
        return np.minimum(credit // UNIT, self.lengths)

    def _round_of(self, queues: np.ndarray, token_offsets: np.ndarray) -> np.ndarray:
        required_credit = (token_offsets + 1) * UNIT
        phase = (self.credits[:, queues] < required_credit).sum(axis=0) - 1
        shortfall = required_credit - self.credits[phase, queues]
        return self.first_rounds[phase] + (shortfall - 1) // self.quanta[phase, queues]
