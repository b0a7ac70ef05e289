"""Multi-step jobs: lake zones, warehouse loads, staging, layout and increments."""
