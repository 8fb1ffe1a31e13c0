from escapecast.cli import main

main()
