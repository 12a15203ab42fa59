"""Thresholds and constants of the grid monitoring rules.

Every numeric rule of the library reads its threshold from a ``GridConfig``
so that a deployment can tune it without touching the operators.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class GridConfig:
    # Valid ranges of a meter reading (bounds are valid).
    voltage_min: float = 170.0
    voltage_max: float = 250.0
    current_min: float = 0.0
    current_max: float = 200.0
    energy_min: float = 0.0
    energy_max: float = 10.0
    # When cycle 1 began (UTC), and how long a cycle lasts.
    first_cycle_start: str = "2026-03-02 00:00:00"
    cycle_minutes: int = 15
    # Energy consistency: expected = V * I / 1000 * hours_per_cycle.
    hours_per_cycle: float = 0.25
    max_energy_error: float = 0.5
    # District and concentrator risk: share of meters in drop / overload.
    risk_share: float = 0.02
    # Quality grades: score >= threshold.
    grade_excellent: float = 98.0
    grade_good: float = 95.0
    grade_acceptable: float = 90.0
    low_quality_score: float = 95.0
    # Saturation limit per meter by zone type, and the fallback limit.
    zone_limits: tuple = (("Residential", 0.55), ("Commercial", 0.95))
    default_zone_limit: float = 0.75
    default_district_factor: float = 1.0
    # Weather condition rules (first match) and inclusive load-risk flags.
    cloudy_cloudiness: float = 75.0
    cloudy_humidity: float = 70.0
    windy_speed: float = 35.0
    hot_temperature: float = 32.0
    cold_temperature: float = 10.0
    clear_cloudiness: float = 25.0
    cooling_risk_temperature: float = 30.0
    heating_risk_temperature: float = 10.0
    solar_risk_cloudiness: float = 70.0
    wind_risk_speed: float = 35.0
    # News correlation with the grid state.
    anomaly_voltage: float = 210.0
    anomaly_drop_count: int = 0
    # Model training.
    forecast_min_rows: int = 36
    news_min_rows: int = 10
    news_min_classes: int = 2
    test_share: float = 0.25
    small_test_share: float = 0.30
    small_set_rows: int = 40
    seed: int = 42
    vocabulary_size: int = 3000
    # Default fills of the forecast training rows.
    default_voltage: float = 220.0
    # Sources written into stored rows.
    stream_source: str = "spark_structured_streaming"
    analytics_source: str = "analytics_job"
    # Dashboard defaults.
    recent_rows: int = 1500
    heatmap_rows: int = 100
    news_feed_rows: int = 20
    news_scoring_rows: int = 100
    # Dimension tables smaller than this many rows are broadcast.
    broadcast_row_limit: int = 100_000
    extra: dict = field(default_factory=dict)


DEFAULT_CONFIG = GridConfig()

# Base risk of a news category and the multiplier of its severity; any value
# not listed takes the fallback.
NEWS_CATEGORY_RISK = {
    "incident": 0.95,
    "maintenance": 0.70,
    "weather_risk": 0.65,
    "industrial_activity": 0.60,
    "public_event": 0.50,
    "normal_news": 0.10,
}
NEWS_CATEGORY_RISK_DEFAULT = 0.30
NEWS_SEVERITY_MULTIPLIER = {"high": 1.00, "medium": 0.75, "low": 0.40}
NEWS_SEVERITY_MULTIPLIER_DEFAULT = 0.50

# District states that count as a physical anomaly for news correlation.
RISK_STATUSES = ("voltage_risk", "overload_risk", "saturation_risk")

# Data-quality alert types, in the order they are raised.
QUALITY_ALERTS = ("missing_values", "invalid_voltage", "invalid_current", "invalid_energy",
                  "inconsistent_energy", "duplicates", "district_coverage", "low_quality_score")

# Topics of the grid and their archive tables.
METER_TOPIC = "grid.meters"
DISTRIBUTOR_TOPIC = "grid.distributors"
CONCENTRATOR_TOPIC = "grid.concentrators"
WEATHER_TOPIC = "env.weather"
NEWS_TOPIC = "news.feed"
ARCHIVE_ROUTES = (
    (METER_TOPIC, "meter_archive"),
    (DISTRIBUTOR_TOPIC, "distributor_archive"),
    (CONCENTRATOR_TOPIC, "concentrator_archive"),
)

REGRESSION_TASK = "energy_consumption_regression"
CLASSIFICATION_TASK = "rss_technical_report_classification"
BEST_MODEL_TASK = "best_model_current"
# Regression models in tie-break order of the best-model choice.
REGRESSION_MODELS = ("linear_regression", "random_forest", "gradient_boosting")
NEWS_MODEL = "tfidf_logistic_regression"
