"""DataFrame transforms: panel and features, quality audits, analytics,
weather, prediction log, reports and incremental loads."""
