"""DataFrame operators: eligibility, chain picks, the log-chain graph, ordered scans,
restore statements and retention purges.  Each takes and returns DataFrames."""
