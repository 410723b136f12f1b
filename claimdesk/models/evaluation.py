"""Model evaluation on held-out data."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Backtest:
    """Predictions for a held-out period, with model and baseline scores. Scores are None if there are no rows."""

    name: str
    metric: str
    predictions: DataFrame
    score: float | None
    baseline_score: float | None

    def reported(self) -> DataFrame:
        """Log both scores and return the predictions."""
        log.info(
            "%s: %s is %s, against %s for the baseline",
            self.name,
            self.metric,
            self.score,
            self.baseline_score,
        )
        return self.predictions
