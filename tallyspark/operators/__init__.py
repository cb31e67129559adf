"""DataFrame-to-DataFrame analyses: tabulation, segments, ranks, tests, quality."""
