"""The pacing formula and the business rules that constrain its proposals.

A proposal is a new datediff: 0 removes the throttle, 999 pauses the campaign and null
recommends no change.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from pacekeeper.functions.numbers import round_half_even

# Sentinel datediff values. Both MAX_THROTTLE and PAUSED count as paused.
UNTHROTTLED = 0
MAX_THROTTLE = 99
PAUSED = 999


@dataclass(frozen=True)
class PacingPolicy:
    """Settings that control pacing proposals.

    ``goal_pct`` is the percentage of its monthly target a campaign should reach by month end.
    ``pause_repeated`` also allows pausing campaigns whose rule repeats the same threshold.
    """

    goal_pct: float = 103.0
    pause_repeated: bool = False


DEFAULT_POLICY = PacingPolicy()


def raw_proposal(
    datediff: Column, projected_pct: Column, policy: PacingPolicy = DEFAULT_POLICY
) -> Column:
    """Compute the datediff that meets the goal if delivery is proportional to the eligible share.

    Returns null for paused campaigns and those without a usable projection.
    """
    eligible_pct = 100 - datediff.cast("double")
    required_pct = F.try_divide(policy.goal_pct * eligible_pct, projected_pct)
    return F.when(~is_paused(datediff), round_half_even(100 - required_pct, 1))


def restricted_proposal(
    proposal: Column,
    *,
    datediff: Column,
    kind: Column,
    mtd_pct: Column,
    is_control: Column,
    policy: PacingPolicy = DEFAULT_POLICY,
) -> Column:
    """Apply range limits and business rules to a raw proposal.

    Three rules apply, in order of precedence. First, an out-of-range proposal is clamped, and one
    that would exclude the whole audience or have no effect on an unthrottled campaign is dropped.
    Second, a campaign that has met its target is paused, unless it is a control group. Third, any
    remaining proposal is kept, unless it throttles an unthrottled campaign by one point or less.
    """
    no_change = F.lit(None).cast("double")
    is_unthrottled = datediff == UNTHROTTLED
    pausable_kinds = ["none", "single"] + (
        ["repeated"] if policy.pause_repeated else []
    )

    is_out_of_range = ~proposal.between(0, 100)
    clamped_proposal = F.when(proposal < 0, UNTHROTTLED).otherwise(MAX_THROTTLE)
    should_drop = (proposal == 100) | (is_unthrottled & (proposal < 1))
    is_target_met = (mtd_pct >= 100) & (is_control | kind.isin(pausable_kinds))
    pause_proposal = F.when(is_control | is_paused(datediff), no_change).otherwise(
        PAUSED
    )
    return (
        F.when(is_out_of_range, clamped_proposal)
        .when(should_drop, no_change)
        .when(is_target_met, pause_proposal)
        .when(is_unthrottled & (proposal <= 1), no_change)
        .otherwise(proposal)
    )


def apply_exemption(proposal: Column, *, datediff: Column, is_exempt: Column) -> Column:
    """Propose removing the throttle from exempt campaigns, or no change if already unthrottled."""
    exempt_proposal = F.when(~datediff.eqNullSafe(UNTHROTTLED), float(UNTHROTTLED))
    return F.when(is_exempt, exempt_proposal).otherwise(proposal)


def pacing_action(proposal: Column, datediff: Column) -> Column:
    """Classify the effect of a proposal as 'keep', 'pause', 'tighten' or 'loosen'."""
    return (
        F.when(proposal.isNull() | (proposal == datediff), "keep")
        .when(proposal == PAUSED, "pause")
        .when(proposal > datediff, "tighten")
        .otherwise("loosen")
    )


def is_paused(datediff: Column) -> Column:
    """Return true for the datediffs that effectively stop a campaign's delivery."""
    return datediff.isin(MAX_THROTTLE, PAUSED)
