"""Writers: per-load facts, whole tables, clustered and month-partitioned
layouts, versioned dimensions and JDBC appends."""
