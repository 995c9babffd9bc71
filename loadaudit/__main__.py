from loadaudit.cli import main

main()
