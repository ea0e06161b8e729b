"""Models trained on the feeds for prediction, forecasting, recommendation and clustering.

Supervised models train on historical data and use the most recent days as a holdout set, so their
output reflects performance on unseen data.
"""
