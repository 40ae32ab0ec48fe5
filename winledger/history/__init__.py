"""Historical analyses of the change feed: versions, stage durations, snapshots and restatements."""
