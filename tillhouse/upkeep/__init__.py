"""Lake maintenance jobs: quarantine release, customer erasure, file compaction and format migration."""
