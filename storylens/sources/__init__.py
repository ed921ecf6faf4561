"""Reading and writing the datasets: raw landings, feed pulls and stored tables."""
