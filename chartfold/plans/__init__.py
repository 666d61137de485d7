"""Jobs that build, store, serve and maintain the hospital document collections."""
