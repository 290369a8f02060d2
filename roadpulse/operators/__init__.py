"""DataFrame operators: delay, tier profile, slow minutes, bottleneck episodes."""
