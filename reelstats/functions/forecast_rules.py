"""Business rules that keep random forest predictions plausible for extreme inputs."""

from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, when

# Display labels for the two predicted classes.
PROFIT = "盈利 (Profit)"
LOSS = "亏损 (Loss)"


def calibrated_revenue(forecast: Column, budget: Column, popularity: Column) -> Column:
    """Discount the forecast for low popularity, then clamp it to multiples of the budget.

    Revenue is capped at 5x budget for low-budget, low-popularity films and at 20x for all but the
    most popular. The floor is 0.5x budget for every film.
    """
    discount = when(popularity < 5, 0.3).when(popularity < 15, 0.6).otherwise(1.0)
    # A cap that does not apply is null, which least() skips.
    caps = (
        when((budget < 5_000_000) & (popularity < 10), budget * 5),
        when(popularity < 100, budget * 20),
    )
    clamped = greatest(least(forecast * discount, *caps), budget * 0.5)
    return when(forecast.isNotNull(), clamped)


def forced_loss(budget: Column, popularity: Column) -> Column:
    """Flag films whose popularity is too low for their budget as losses, overriding the model."""
    low_budget_loss = (budget < 1_000_000) & (popularity < 5)
    high_budget_loss = (budget > 100_000_000) & (popularity < 30)
    return low_budget_loss | high_budget_loss


def verdict(prediction: Column, is_forced_loss: Column) -> Column:
    """Return the display label for a predicted class (1 is profit); null for a null prediction."""
    return when((prediction == 1) & ~is_forced_loss, PROFIT).when(
        prediction.isNotNull(), LOSS
    )
