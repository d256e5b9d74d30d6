"""The matrix-factorisation recommender: training, scoring, recommending and updating."""
