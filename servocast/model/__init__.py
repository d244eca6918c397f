"""Recurrent forecasting model: the network, the model store, and training and scoring on Spark."""
