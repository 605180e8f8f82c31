"""Page view analytics: active users, view counts, sessions and attribution."""
