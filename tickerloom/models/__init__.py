"""Models trained on warehouse data: next-year loss prediction, peer clustering and ratio anomaly detection."""
