"""Models trained on trip data: fares, durations, tips, zone clusters and demand."""
