"""The racing model: entities, silver, gold, analytics, ledger and loads."""
