"""Network analysis of routes and trip flows between locations."""
