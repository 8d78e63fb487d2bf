"""Label values shared by every job."""

POSITIVE = "positive"
NEGATIVE = "negative"
NEUTRAL = "neutral"

# Output order of per-label columns in the daily reports.
LABELS = (NEUTRAL, NEGATIVE, POSITIVE)
POLARITIES = (POSITIVE, NEGATIVE)

# Ties between the two Bayes scores: a side wins only by more than this margin.
BAYES_MARGIN = 1e-9
