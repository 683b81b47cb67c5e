"""Generic DataFrame operators reused by the shop jobs."""
