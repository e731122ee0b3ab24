from tidewick.cli import main

main()
