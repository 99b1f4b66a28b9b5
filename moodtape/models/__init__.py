"""Models trained on the stored data. Training is distributed; only small aggregates are collected to the driver."""
