"""Row operators of the two jobs: filters, splits, projections and keyed state."""
