"""Serving layer for the lead history: single searches, batch requests and bulk exports."""
