"""Registry of backtests by name. Each takes a ``Star`` and evaluates a model on held-out rows."""

from tillhouse.models import categories, customer_outlook, forecast, freight, lateness

BACKTESTS = {
    "repeat_purchase": customer_outlook.repeat_purchase,
    "future_value": customer_outlook.future_value,
    "late_delivery": lateness.late_delivery,
    "freight": freight.impute_freight,
    "categories": categories.impute_categories,
    "daily_revenue": forecast.forecast_daily_revenue,
}
