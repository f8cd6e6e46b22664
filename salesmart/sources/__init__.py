"""Readers and writers of the delivered extracts: order-line deliveries, CSV exports, workbooks."""
