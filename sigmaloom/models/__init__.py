"""Models trained on prepared readings to detect faults that fixed control limits miss."""
