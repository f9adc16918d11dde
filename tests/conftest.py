pytest_plugins = ["tests.fixtures", "tests.side_by_side"]
