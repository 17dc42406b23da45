"""Store maintenance jobs: imports, merges, summaries, retention and compaction."""
