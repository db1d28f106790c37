"""Job run history, workspace concurrency and reliability."""
