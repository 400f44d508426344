"""Models trained on registry data: risk scoring, lookalikes, classification and clustering."""
