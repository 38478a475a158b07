"""Machine learning models of card behaviour: fraud scoring, segmentation and anomaly detection."""
