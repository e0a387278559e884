"""Models trained on the cube's historical data, with training and scoring on Spark."""
