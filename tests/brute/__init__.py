"""Plain-Python versions of the message and ledger rules, used as test oracles."""
