"""Models trained on earlier journeys and scored on later ones."""
