"""Jobs that parse raw downloads into typed rows and report rejected input."""
