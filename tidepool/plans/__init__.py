"""End-to-end jobs: the trending-words feed job and the order-exchange job, with their side outputs."""
