"""Parameters of one A/B experiment: arm labels, test settings and funnel steps."""

from __future__ import annotations

from dataclasses import dataclass, field

# Funnel steps: short name -> milestone timestamp that marks the step as reached.
FUNNEL_STEPS: dict[str, str] = {
    "ver": "user_verified_at",
    "ft": "free_trial_started_at",
    "sub": "subscription_started_at",
    "ref": "subscription_refunded_at",
}


@dataclass(frozen=True)
class Experiment:
    """Arm labels and inference settings.

    ``control`` and ``test`` are compared; identity cleaning looks only at
    ``clean_arms`` (by default the same two labels), other arms pass through.
    ``confidence`` and ``power`` drive intervals and detectable effects,
    ``fdr_alpha`` is the false-discovery rate and ``min_cohort`` the smallest
    arm size a segment needs to be tested.
    """

    control: str = "ca"
    test: str = "va"
    clean_arms: tuple[str, ...] = field(default=("ca", "va"))
    confidence: float = 0.95
    power: float = 0.8
    fdr_alpha: float = 0.05
    min_cohort: int = 50

    @property
    def arms(self) -> tuple[str, str]:
        return (self.control, self.test)


DEFAULT = Experiment()
