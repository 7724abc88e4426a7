"""The monthly report, alerts and exports."""
