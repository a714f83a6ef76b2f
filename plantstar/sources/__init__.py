"""Readers of the message logs (change-data-capture and shop-floor feeds) and the catalog."""
