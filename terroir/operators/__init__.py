"""Reusable distributed operators: numbering, statistics, nearest-site matching,
materialisation and segmented tables."""
