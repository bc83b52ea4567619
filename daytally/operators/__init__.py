"""DataFrame-in, DataFrame-out operators over the activity log."""
