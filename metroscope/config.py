"""Study parameters.

Every constant that shapes a result is a field here, so callers can change the
study window, the ranking size or the model grid without touching code.  The
defaults are the study's standard settings.
"""

from __future__ import annotations

from dataclasses import dataclass, field


# Puerto Rico metro codes left out of the employment study.
PUERTO_RICO_AREAS = (38660, 32420, 25020, 11640, 10380, 41980, 41900)

# Metro codes the regression sweep fits one slice each for, in the study's order:
# seven fast-growing areas, then eight slow-growing ones.
SWEEP_AREAS = (
    39900, 15980, 35620, 44700, 46700, 19100, 42660,
    37980, 41180, 14500, 27180, 33780, 19060, 48260, 45460,
)

# (label, feature) pairs of the one-feature models, in the study's order.
SWEEP_PAIRS = (
    ("population", "total_employment"),
    ("population", "median_hourly_income"),
    ("housing", "total_population"),
    ("housing", "total_employment"),
    ("housing", "median_hourly_income"),
)


@dataclass(frozen=True)
class StudyConfig:
    start_year: int = 2010
    end_year: int = 2017
    top_n: int = 5
    excluded_employment_areas: tuple[int, ...] = PUERTO_RICO_AREAS
    snapshot_month: int = 6
    snapshot_day: int = 30
    reg_param: float = 0.3
    price_caps: tuple[int, ...] = (150000, 200000)
    sweep_year: int = 2016
    sweep_areas: tuple[int, ...] = SWEEP_AREAS
    sweep_pairs: tuple[tuple[str, str], ...] = field(default=SWEEP_PAIRS)
    split_seed: int = 42
    train_percent: int = 90

    @property
    def years(self) -> list[int]:
        return list(range(self.start_year, self.end_year + 1))

    @property
    def n_years(self) -> int:
        return self.end_year - self.start_year + 1


DEFAULT = StudyConfig()
