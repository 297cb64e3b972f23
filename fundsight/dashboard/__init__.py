"""Dashboard result sets: tiles, trends and drill-downs."""
