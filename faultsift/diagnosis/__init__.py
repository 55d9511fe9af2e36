"""Classifiers that predict an episode's failure mode, and their evaluation reports."""
