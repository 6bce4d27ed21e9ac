"""DataFrame -> DataFrame transforms shared by batch jobs and streams."""

from filingpulse.operators.compare import (
    baseline_prefix,
    chart_series,
    live_vs_baseline,
    live_vs_baseline_positional,
    scale_bands,
    seconds_above_p95,
    time_positions,
)
from filingpulse.operators.counts import (
    daily_counts_by_second,
    visits_by_company,
    visits_by_date_second,
    visits_by_second,
    visits_by_second_company,
)
from filingpulse.operators.leaderboard import (
    labelled_board,
    rank_companies,
    recent_visits,
    top_companies,
    top_companies_recent,
)
from filingpulse.operators.percentiles import (
    approx_second_percentiles,
    baseline_from_visits,
    second_percentiles,
)
from filingpulse.operators.windows import window_company_counts, window_leaders

__all__ = [
    "approx_second_percentiles",
    "baseline_from_visits",
    "baseline_prefix",
    "chart_series",
    "daily_counts_by_second",
    "labelled_board",
    "live_vs_baseline",
    "live_vs_baseline_positional",
    "rank_companies",
    "recent_visits",
    "scale_bands",
    "second_percentiles",
    "seconds_above_p95",
    "time_positions",
    "top_companies",
    "top_companies_recent",
    "visits_by_company",
    "visits_by_date_second",
    "visits_by_second",
    "visits_by_second_company",
    "window_company_counts",
    "window_leaders",
]
