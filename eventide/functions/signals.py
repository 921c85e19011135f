"""Column expressions for traffic-signal phase events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Phases of a regular cycle run 1..8; 0 is the emergency phase.
EMERGENCY_PHASE = 0
CYCLE_LENGTH = 8


def phase_count() -> Column:
    """Every event counts as one phase change."""
    return F.lit(1).cast("long")


def emergency_flag(phase: str = "phase") -> Column:
    """1 for an emergency phase, 0 otherwise (out-of-range phases included)."""
    return F.when(F.col(phase) == EMERGENCY_PHASE, 1).otherwise(0).cast("long")


def out_of_range(phase: Column) -> Column:
    return (phase < 0) | (phase > CYCLE_LENGTH)


def breaks_cycle(prev_phase: Column, phase: Column) -> Column:
    """A phase change that breaks the cycle rules.

    Out of range, or a skip forward by more than one step when neither phase is
    an emergency.  The remainder keeps the sign of the earlier phase, so after
    phase 8 only 0 and 1 are allowed, and moves backward or repeats pass.
    The first event of a sequence (no earlier phase) is never a violation.
    """
    skip = ((prev_phase != EMERGENCY_PHASE) & (phase != EMERGENCY_PHASE)
            & ((phase - (prev_phase % CYCLE_LENGTH)) > 1))
    return prev_phase.isNotNull() & (out_of_range(phase) | skip)
