"""Modelling jobs: prediction, forecasting, clustering, optimal binning and entity resolution."""
