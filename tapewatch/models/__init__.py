"""Models trained on the tick archive. Like the plans, each takes a SparkSession and the archive directory."""

import datetime

# Train/test cutoff: predictive models train on ticks before this date and are applied from this date onwards.
TRAINING_END = datetime.date(2022, 7, 1)
