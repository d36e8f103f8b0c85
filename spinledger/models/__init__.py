"""Prediction, recommendation and clustering models trained on the plays.

Per-listener, per-track and per-artist model state is joined from tables rather than broadcast
as vectors, so model size isn't limited by a single machine's memory.
"""
