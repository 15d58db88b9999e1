from barlytics.cli import main

main()
