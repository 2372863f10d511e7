"""Jobs over whole lakehouses: refreshes, table versions, schedule replays and merges."""
