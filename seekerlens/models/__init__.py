"""Models trained on the event log to predict and explain churn, activation and user value."""
