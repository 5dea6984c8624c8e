"""Statistical models for imputing missing values and flagging likely errors in records."""
