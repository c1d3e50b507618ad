"""Academic records: integrity, table maintenance, rosters and grades."""
