"""DataFrame -> DataFrame operators over the typed ledger."""
