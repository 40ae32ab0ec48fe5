"""Jobs that keep a warehouse up to date: the daily refresh and the incremental loads."""
