"""Writers for the order-log, execution and quarantine tables."""
